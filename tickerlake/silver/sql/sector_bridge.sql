SELECT sector_id, sub_sector_id FROM {{sector_combinations}}
