SELECT source AS filename,
       count(kind) AS data_lines,
       count(*) FILTER (kind = 'good') AS good_lines,
       count(*) FILTER (kind = 'long') AS long_lines,
       count(*) FILTER (kind = 'bad') AS bad_lines,
       arg_min(lower(line) = array_to_string(names, ','), line_id) AS header_ok,
       count(*) FILTER (kind <> 'good') = 0 AS strict_ok
FROM (${csv_rows})
GROUP BY source
