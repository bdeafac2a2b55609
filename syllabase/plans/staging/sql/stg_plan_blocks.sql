-- Every element of the chosen files with its discipline blocks.
SELECT * EXCLUDE (blocks, external_id),
    json_normalize(to_json(blocks))::VARCHAR AS disciplines_blocks,
    len(blocks)::INT AS block_count
FROM chosen_exports
