SELECT cid, cntry, clean_cntry FROM location_records
