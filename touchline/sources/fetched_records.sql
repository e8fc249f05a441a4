-- Invalid UTF-8 is split into characters and the longest starts of characters; each of the latter becomes U+FFFD.
SELECT feed, feed || '_topic' AS topic, partition_no, offset_no, make_timestamp(epoch_us(appended_at)) AS appended_at,
    coalesce(try(decode(payload)), array_to_string(list_transform(
        regexp_extract_all(hex(payload),
            '(?:C[2-9A-F]|D.)(?:[89AB].)?'
            || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}'
            || '|..'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))
    ), '')) AS line_text
FROM (SELECT 'ad' AS feed, * FROM ad_topic UNION ALL SELECT 'gateway', * FROM gateway_topic)
