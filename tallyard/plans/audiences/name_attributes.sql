-- Expects a relation named_audiences (audience_id, name).
SELECT audience_id,
       if(contains(name, '|Audience Identification|'), 'Testing and Personalization', 'Paid Media')
           AS testing_personalization,
       regexp_extract(name, '3p\|Account\|Company\|(.*)\|', 1) AS company,
       regexp_extract(name, '[13]p\|(Profile|Audience Identification)\|Interest Topic\|(.*) - ', 2)
           AS cont_int_area_dscr,
       regexp_extract(name, '3p\|Competitive\|Install\|(.*)\|', 1) AS product_install,
       regexp_extract(name, '\|Project Code - (.*)_', 1) AS proj_cd,
       regexp_extract(name, '\|Plan - (.*?)_', 1) AS plan_name,
       regexp_extract(name, '\|Program - (.*?)_', 1) AS prog_name,
       regexp_extract(name, '1p\|site\.example\|GBT\|.* - (B[A-Za-z0-9][0-9]{3})\|', 1)
           AS gbt_lvl_10_cd,
       regexp_extract(name, '1p\|site\.example\|GBT\|.* - (17[a-zA-Z]{3})\|', 1) AS gbt_lvl_17_cd,
       regexp_extract(name, '[13]p\|(Profile|Audience Identification)\|Industry\|(.*) -', 2)
           AS ind_dscr,
       coalesce(
           nullif(regexp_extract(name, job_role || '([^-]+ - [^-]+) - [^-]+\|', 1), ''),
           nullif(regexp_extract(name, job_role || '([^-]+) - [^-]+\|', 1), ''),
           regexp_extract(name, job_role || '([^-]+)\|', 1)
       ) AS job_role_dscr,
       regexp_extract(name, '\|([a-zA-Z0-9]{3})_', 1) AS vend_dscr,
       if(upper(name[:2]) IN ('1P', '3P'), upper(name[:2]), 'NA') AS audience_type
FROM (
    SELECT *, '3p\|(?:Profile|Audience Identification)\|Job Role\|' AS job_role
    FROM named_audiences
)
