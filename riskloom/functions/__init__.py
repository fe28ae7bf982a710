"""Native column expressions that run entirely in Spark's generated code."""
