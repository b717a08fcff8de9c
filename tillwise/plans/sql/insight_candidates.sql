-- uses: insight_ranking
-- Everything except the wording.
SELECT source, subject, score FROM insight_ranking
