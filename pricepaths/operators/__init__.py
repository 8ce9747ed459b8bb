"""DataFrame -> DataFrame operators, grouped by stage of the price workflow."""
