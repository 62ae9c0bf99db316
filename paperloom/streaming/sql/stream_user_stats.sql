-- uses: user_activity
SELECT * EXCLUDE (email, nom) FROM user_activity
