"""Business pipelines and queries, each a function of DataFrames."""
