-- The plan mart with each row's two verdicts.
SELECT *, on_check IS NOT DISTINCT FROM 'verified' AS verified,
    (laboriousness = CASE qualification WHEN 'bachelor' THEN 240 WHEN 'master' THEN 120 END)
        IS NOT TRUE AS wrong
FROM cdm_plans
