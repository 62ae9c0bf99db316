-- uses: facet_values
SELECT facet, facet_value, count(*) AS articles FROM facet_values GROUP BY ALL
