SELECT id, user_id, created_at, expires_at
FROM login_sessions
WHERE is_active AND revoked_at IS NULL AND expires_at > TIMESTAMPTZ '2025-07-01 00:00:00Z'
