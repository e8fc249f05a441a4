SELECT *, 'click' AS kind FROM ({{clicks}})
UNION ALL BY NAME
SELECT *, 'registration' AS kind FROM ({{registrations}})
