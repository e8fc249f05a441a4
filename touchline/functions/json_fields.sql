-- From a text to a map of its top-level fields, last value first; NULL unless it is one strict JSON object.
lambda text: CASE
    WHEN try(json_type(text)) = 'OBJECT'
        AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
    THEN map_from_entries(list_filter(
        list_zip(json_keys(text), json_extract(text, '$.*')),
        lambda field, position: NOT list_contains(json_keys(text)[position + 1:], field[1])
    ))
END
