"""DataFrame -> DataFrame operators. They take column names and know nothing of the datasets."""
