-- The ids that lead nowhere.
WITH failed (link, id) AS (
    SELECT 'plan_without_detail', id FROM current_plans ANTI JOIN delivered_details USING (id)
    UNION SELECT 'detail_without_plan', id FROM delivered_details ANTI JOIN current_plans USING (id)
    UNION SELECT 'external_id_without_description', external_id
    FROM listed_external_ids SEMI JOIN current_plans USING (turn)
    ANTI JOIN stg_plan_description d ON d.id = external_id
    UNION SELECT 'discipline_without_unit', wp_id
    FROM current_entries ANTI JOIN current_unit_rows USING (wp_id)
    UNION SELECT 'discipline_without_plan', wp_id
    FROM current_unit_rows ANTI JOIN current_entries USING (wp_id)
    UNION SELECT 'assessment_without_discipline', id
    FROM stg_evaluation_tools ANTI JOIN current_entries USING (wp_id)
    ANTI JOIN current_unit_rows USING (wp_id) WHERE wp_id IS NOT NULL
)
SELECT * FROM failed WHERE id IS NOT NULL
