"""Jobs over a folder of feeds, each taking (spark, folder) and returning a DataFrame, with the SQL references used by the tests."""
