SELECT signup_id, {{document}} AS document FROM ({{match_in_arrival_order}})
