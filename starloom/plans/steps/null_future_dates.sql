SELECT cid, bdate, gen, clean_bdate FROM demographic_records
