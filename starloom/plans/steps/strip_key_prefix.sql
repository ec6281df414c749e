SELECT cid, bdate, gen, clean_cid FROM demographic_records
