-- From a JSON value to a 64-bit integer, bare or quoted.
lambda value: CASE WHEN regexp_full_match(value ->> '$', '-?[0-9]+') THEN try_cast(value ->> '$' AS BIGINT) END
