WITH columns AS (
    SELECT table_name, column_name, ordinal_position::INT AS ordinal,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                          ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
), tables AS (
    SELECT table_name, count(*)::INT AS column_count,
           'CREATE TABLE ' || table_name || ' ('
               || string_agg(column_name || ' ' || upper(data_type), ',' ORDER BY ordinal)
               || ') USING parquet' AS table_ddl
    FROM columns GROUP BY 1
), sizes AS (
    SELECT 'yellow_trips' AS table_name, count(*) AS row_count FROM yellow_trips
    UNION ALL SELECT 'green_trips', count(*) FROM green_trips
    UNION ALL SELECT 'zones', count(*) FROM zones
)
SELECT table_name, column_name, ordinal, data_type, row_count, column_count, table_ddl
FROM columns JOIN tables USING (table_name) JOIN sizes USING (table_name)
