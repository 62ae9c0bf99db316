-- uses: watched_hits
SELECT * FROM watched_hits
