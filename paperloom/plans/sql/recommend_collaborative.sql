-- uses: collaborative_ranking
SELECT * FROM collaborative_ranking WHERE rank <= 10
