SELECT
    id,
    email,
    list_sort(list_intersect(domaines, ['genomics', 'machine learning'])) AS "matched",
    len("matched") = 2 AS has_all
FROM app_users
WHERE list_has_any(domaines, ['genomics', 'machine learning'])
