"""Layer plans: cleansed tables, star schema, checks, reports and loads."""
