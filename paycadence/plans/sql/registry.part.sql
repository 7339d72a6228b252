cust AS (
  SELECT
    SK_ID_CURR AS customer_id,
    TARGET AS past_default,
    CASE WHEN NAME_CONTRACT_TYPE = 'Cash loans' THEN 'cash_loans'
         WHEN NAME_CONTRACT_TYPE = 'Revolving loans' THEN 'revolving_loans' ELSE 'not_informed' END AS contract_type,
    CASE WHEN CODE_GENDER = 'F' THEN 'female' WHEN CODE_GENDER = 'M' THEN 'male' ELSE 'not_informed' END AS gender,
    CASE WHEN NAME_INCOME_TYPE IN ('Working', 'Commercial associate', 'Pensioner', 'State servant', 'Unemployed',
                                  'Student', 'Businessman', 'Maternity leave')
         THEN regexp_replace(lower(NAME_INCOME_TYPE), '[^a-z0-9]+', '_', 'g') ELSE 'not_informed' END AS income_type,
    CASE WHEN NAME_EDUCATION_TYPE IN ('Secondary / secondary special', 'Higher education', 'Incomplete higher',
                                     'Lower secondary', 'Academic degree')
         THEN regexp_replace(lower(NAME_EDUCATION_TYPE), '[^a-z0-9]+', '_', 'g') ELSE 'not_informed' END AS education,
    CASE WHEN NAME_FAMILY_STATUS IN ('Married', 'Single / not married', 'Civil marriage', 'Separated', 'Widow')
         THEN regexp_replace(lower(NAME_FAMILY_STATUS), '[^a-z0-9]+', '_', 'g') ELSE 'not_informed' END AS family_status,
    CASE WHEN NAME_HOUSING_TYPE IN ('House / apartment', 'With parents', 'Municipal apartment', 'Rented apartment',
                                   'Office apartment', 'Co-op apartment')
         THEN regexp_replace(lower(NAME_HOUSING_TYPE), '[^a-z0-9]+', '_', 'g') ELSE 'not_informed' END AS housing,
    CASE WHEN OCCUPATION_TYPE IN ('Laborers', 'Core staff', 'Accountants', 'Managers', 'Drivers', 'Sales staff',
                                 'Cleaning staff', 'Cooking staff', 'Private service staff', 'Medicine staff',
                                 'Security staff', 'High skill tech staff', 'Waiters/barmen staff', 'Low-skill Laborers',
                                 'Realty agents', 'Secretaries', 'IT staff', 'HR staff')
         THEN regexp_replace(lower(OCCUPATION_TYPE), '[^a-z0-9]+', '_', 'g') ELSE 'not_informed' END AS occupation,
    CASE FLAG_OWN_CAR WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS owns_car,
    CASE FLAG_OWN_REALTY WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS owns_property,
    AMT_INCOME_TOTAL AS income,
    AMT_CREDIT AS credit,
    AMT_ANNUITY AS annuity,
    CAST(round(abs(DAYS_BIRTH) / 365.25) AS INTEGER) AS age_years,
    CASE WHEN DAYS_EMPLOYED IS NULL OR DAYS_EMPLOYED = 365243 THEN NULL
         ELSE round(abs(DAYS_EMPLOYED) / 365.25, 2) END AS employment_years,
    round(AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0), 2) AS credit_income_ratio,
    round(AMT_ANNUITY / NULLIF(AMT_INCOME_TOTAL, 0), 2) AS annuity_income_ratio,
    FLAG_EMAIL AS has_email,
    FLAG_MOBIL AS has_mobile,
    FLAG_CONT_MOBILE AS has_reachable_mobile,
    FLAG_PHONE AS has_phone,
    CASE WHEN AMT_INCOME_TOTAL < 0 OR AMT_CREDIT < 0 OR AMT_ANNUITY < 0 OR AMT_GOODS_PRICE < 0 THEN 1 ELSE 0 END
      AS has_negative_amount,
    CAST((SK_ID_CURR IS NULL)::INT + (AMT_INCOME_TOTAL IS NULL)::INT + (AMT_CREDIT IS NULL)::INT
       + (AMT_ANNUITY IS NULL)::INT + (DAYS_BIRTH IS NULL)::INT AS INTEGER) AS n_critical_nulls
  FROM applicants
),
reg1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY income DESC NULLS LAST, credit DESC NULLS LAST, age_years ASC NULLS LAST) AS rn
    FROM cust WHERE customer_id IS NOT NULL
  ) WHERE rn = 1
)
