-- The interactions that show interest.
SELECT * FROM interactions WHERE action_type IN ('read', 'download', 'bookmark', 'rating')
