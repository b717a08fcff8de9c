-- uses: analysis_scope, section_totals
-- Every scalar except the time of the run.
SELECT * FROM analysis_scope POSITIONAL JOIN section_totals
