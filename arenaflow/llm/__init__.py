"""Operations of a training-data pipeline over text, pages and embeddings.

Each module holds one operation with a general interface over DataFrames; ``queries`` applies
them to the tables of a folder with production parameters. Columns are taken by name and other
columns of the input are ignored, so tables may carry any extra columns.
"""
