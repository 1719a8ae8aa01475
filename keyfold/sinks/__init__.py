"""Writers: lossless Parquet, CSV, JSON and text files and the catalog tables over them."""
