FROM {{linked_hashes_bucketed}}
