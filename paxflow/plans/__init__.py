"""Batch jobs of (spark, folder of tables) and the DuckDB SQL that defines their results.

flow: the estimate over the flight and capacity logs; board: board fetches to records;
board_publish: writing board records to logs and a quarantine; results: keyed result
tables, wire encoding, capacity publishing, the flight archive; coverage: monitoring.
"""
