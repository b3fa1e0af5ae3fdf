SELECT table_name, business_key, reason FROM rejected_master
