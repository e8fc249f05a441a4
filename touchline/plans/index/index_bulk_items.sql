SELECT json_object('index', json_object('_index', 'attributions', '_id', doc_id))::VARCHAR AS action,
    {{document}} AS document
FROM index_docs
