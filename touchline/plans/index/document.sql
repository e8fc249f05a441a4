-- The JSON text of a row's four fields, without those that are NULL.
json_merge_patch('{}',
    json_object('user_id', user_id, 'creative_id', creative_id, 'country', country, 'ts', ts))::VARCHAR
