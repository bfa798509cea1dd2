-- uses: joined_applicants
FROM (
    SELECT split, uid, target,
        COLUMNS(* EXCLUDE (
            split, uid, target, name_contract_type, credit_types, enquiry_types,
            open_date_max, open_date_min, closed_date_max, closed_date_min,
            enquiry_date_max, enquiry_date_min
        ))::DOUBLE
    FROM joined_applicants
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, uid, target))))
