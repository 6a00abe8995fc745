SELECT chain, block_number, hash, parent_hash FROM {{decoded_blocks}} WHERE block_number <= tip - 64
