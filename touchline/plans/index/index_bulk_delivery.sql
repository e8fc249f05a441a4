SELECT doc_id, 'attributions' AS index_name, {{document}} AS document FROM index_docs
