CASE
    WHEN $1 NOT LIKE '0000%' AND regexp_full_match(
        $1, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
    )
    THEN TRY_CAST(regexp_extract($1, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
END
