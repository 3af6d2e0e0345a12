"""DataFrame operators of the profile ETL."""
