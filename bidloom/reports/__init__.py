"""Business reports built on the fact tables. Unlike the reporting table, they count each fact row once."""
