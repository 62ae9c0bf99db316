WITH RECURSIVE signups AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY changed_at, change_id) AS turn
    FROM user_changes
    WHERE change_type = 'signup'
        AND length(email) <= 255
        AND length(nom) <= 255
        AND length(coalesce(prenom, '')) <= 255
        AND length(coalesce(institution, '')) <= 500
        AND email NOT IN (SELECT email FROM app_users)
        AND user_id NOT IN (SELECT id FROM app_users)
), in_turn AS (
    SELECT 0::BIGINT AS turn, false AS admitted, []::VARCHAR[] AS taken
    UNION ALL
    SELECT turn, NOT list_has_any(taken, keys), if(list_has_any(taken, keys), taken, taken || keys)
    FROM (
        SELECT signups.turn, taken, ['email ' || email, 'id ' || user_id] AS keys
        FROM in_turn JOIN signups ON signups.turn = in_turn.turn + 1
    )
)
SELECT * EXCLUDE (last_login), false AS is_new FROM app_users
UNION ALL
SELECT
    user_id,
    email,
    nom,
    prenom,
    institution,
    coalesce(domaines, []),
    coalesce(is_active, true),
    TIMESTAMPTZ '2025-07-01 00:00:00Z',
    TIMESTAMPTZ '2025-07-01 00:00:00Z',
    true
FROM signups JOIN in_turn USING (turn)
WHERE admitted
