WITH edits AS (
    SELECT
        user_id AS id,
        arg_max(nom, (changed_at, change_id)) AS nom,
        arg_max(prenom, (changed_at, change_id)) AS prenom,
        arg_max(institution, (changed_at, change_id)) AS institution,
        arg_max(domaines, (changed_at, change_id)) AS domaines,
        arg_max(is_active, (changed_at, change_id)) AS is_active,
        count(DISTINCT change_id) AS updates
    FROM user_changes
    WHERE change_type = 'update'
    GROUP BY user_id
)
SELECT
    id,
    email,
    coalesce(edits.nom, app_users.nom) AS nom,
    coalesce(edits.prenom, app_users.prenom) AS prenom,
    coalesce(edits.institution, app_users.institution) AS institution,
    coalesce(edits.domaines, app_users.domaines) AS domaines,
    coalesce(edits.is_active, app_users.is_active) AS is_active,
    created_at,
    if(edits.updates > 0, TIMESTAMPTZ '2025-07-01 00:00:00Z', updated_at) AS updated_at,
    coalesce(edits.updates, 0) AS updates
FROM app_users LEFT JOIN edits USING (id)
