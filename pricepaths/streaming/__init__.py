"""Incremental and streaming maintenance of histories, models and job results."""
