-- A written dataset has null in place of an empty link.
FROM {{linked_hashes}} WHERE consensus_block_hash <> ''
