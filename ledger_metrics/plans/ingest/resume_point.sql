SELECT chain, max(block_number) + 1 AS resume_from FROM stored_block_times GROUP BY chain
