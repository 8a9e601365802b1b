"""Jobs over stored tables: each takes (spark, tables_root) and returns a DataFrame.

``tables_root`` is a folder holding one Parquet table per name (payloads,
batch_lines, readings, events). Jobs that write files put them in a new
folder under the session's shared checkpoint folder.
"""
