SELECT cid, bdate, gen, clean_gen FROM demographic_records
