SELECT site, site || '_' || patid AS syn_pt_id, immunizationid, vx_code, vx_admin_date,
       vx_record_date
FROM immunization
