WITH nodes AS ${export_nodes}
SELECT * EXCLUDE (path) FROM ${export_columns}
