-- Decodes the column "text" of a relation named "payloads", keeping that relation's columns.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN IF(json_type(text) = 'OBJECT', text, NULL) END AS doc
    FROM payloads
), typed AS (
    SELECT *,
           [IF(json_type(doc, k) IN ('BIGINT', 'UBIGINT'), TRY_CAST(doc ->> k AS BIGINT), NULL)
            FOR k IN ['timestamp', 'seq']] AS i,
           [IF(json_type(doc, k) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (doc ->> k) IN ('NaN', 'Infinity', '-Infinity'),
               TRY_CAST(doc ->> k AS DOUBLE), NULL)
            FOR k IN ['ax', 'ay', 'az', 'gx', 'gy', 'gz', 'mx', 'my', 'mz', 'roll', 'pitch', 'yaw',
                      'cmd_ail', 'cmd_elev', 'cmd_rud', 'rssi', 'emi_noise',
                      'altitude', 'airspeed']] AS r
    FROM parsed
)
SELECT * EXCLUDE (i, r),
       {timestamp: i[1], seq: i[2], flight_id: doc ->> 'flight_id',
        ax: r[1], ay: r[2], az: r[3], gx: r[4], gy: r[5], gz: r[6], mx: r[7], my: r[8], mz: r[9],
        roll: r[10], pitch: r[11], yaw: r[12], cmd_ail: r[13], cmd_elev: r[14], cmd_rud: r[15],
        rssi: r[16], emi_noise: r[17]} AS fields,
       r[18] AS altitude,
       r[19] AS airspeed
FROM typed
