WITH files AS (
    SELECT [[IF(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
             FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
            FOR line, number IN regexp_split_to_array(content, '\r?\n')
            IF number = 1 OR line != ''] AS lines
    FROM landing_csv
), cells AS (
    SELECT [nullif(cells[list_position(header, name)], '')
            FOR name IN ['timestamp', 'seq', 'flight_id', 'ax', 'ay', 'az', 'gx', 'gy', 'gz',
                         'mx', 'my', 'mz', 'roll', 'pitch', 'yaw', 'cmd_ail', 'cmd_elev', 'cmd_rud',
                         'rssi', 'emi_noise']] AS texts,
           [IF(t SIMILAR TO ' *[-+]?\d+ *', TRY_CAST(t AS BIGINT), NULL) FOR t IN texts[1:2]] AS i,
           [TRY_CAST(t AS DOUBLE) FOR t IN texts[4:]] AS r
    FROM (SELECT lines[1] AS header, unnest(lines[2:]) AS cells FROM files)
)
SELECT i[1] AS timestamp, i[2] AS seq, texts[3] AS flight_id,
       r[1] AS ax, r[2] AS ay, r[3] AS az, r[4] AS gx, r[5] AS gy, r[6] AS gz,
       r[7] AS mx, r[8] AS my, r[9] AS mz, r[10] AS roll, r[11] AS pitch, r[12] AS yaw,
       r[13] AS cmd_ail, r[14] AS cmd_elev, r[15] AS cmd_rud, r[16] AS rssi, r[17] AS emi_noise
FROM cells
