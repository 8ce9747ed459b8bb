"""Jobs over a warehouse folder: each reads the tables it needs, composes the
operators into one lazy plan, writes the tables the job delivers and returns
its result DataFrame."""
