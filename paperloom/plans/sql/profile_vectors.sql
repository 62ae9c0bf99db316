-- uses: profiles
SELECT user_id, 'biobert' AS embedding_model, articles_count, total_weight, profile_vector
FROM profiles
