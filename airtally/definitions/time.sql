list_transform(
    [regexp_extract(
        ${trimmed($1)},
        '^(\d{1,2}):([0-5]?\d)(?::([0-5]?\d)(?:[\pZ\t-\r\x85]+([AaPp])[Mm])?)?$',
        ['h', 'm', 's', 'half'])],
    lambda t: 3600 * CASE
            WHEN t.half = '' AND TRY_CAST(t.h AS INT) <= 23 THEN TRY_CAST(t.h AS INT)
            WHEN t.half <> '' AND TRY_CAST(t.h AS INT) BETWEEN 1 AND 12
                THEN TRY_CAST(t.h AS INT) % 12 + if(upper(t.half) = 'P', 12, 0)
        END + 60 * TRY_CAST(t.m AS INT) + coalesce(TRY_CAST(t.s AS INT), 0)
)[1]
