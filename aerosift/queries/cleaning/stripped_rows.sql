-- The cells of each raw row in table order: as sent, stripped, and read as numbers and times.
SELECT entity_name, row_id,
       list(cell ORDER BY position) AS sent,
       list(raw_cells.stripped ORDER BY position) AS texts,
       list(number_value ORDER BY position) AS numbers,
       list(time_value ORDER BY position) AS times
FROM raw_cells LEFT JOIN parse_raw_values USING (column_name, row_id)
GROUP BY ALL
