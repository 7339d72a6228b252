WITH known(column_name, known) AS (VALUES
  ('NAME_CONTRACT_TYPE', 'Cash loans'), ('NAME_CONTRACT_TYPE', 'Revolving loans'),
  ('CODE_GENDER', 'F'), ('CODE_GENDER', 'M'),
  ('NAME_TYPE_SUITE', 'Unaccompanied'), ('NAME_TYPE_SUITE', 'Family'), ('NAME_TYPE_SUITE', 'Spouse, partner'),
  ('NAME_TYPE_SUITE', 'Children'), ('NAME_TYPE_SUITE', 'Other_A'), ('NAME_TYPE_SUITE', 'Other_B'),
  ('NAME_TYPE_SUITE', 'Group of people'),
  ('NAME_INCOME_TYPE', 'Working'), ('NAME_INCOME_TYPE', 'Commercial associate'), ('NAME_INCOME_TYPE', 'Pensioner'),
  ('NAME_INCOME_TYPE', 'State servant'), ('NAME_INCOME_TYPE', 'Unemployed'), ('NAME_INCOME_TYPE', 'Student'),
  ('NAME_INCOME_TYPE', 'Businessman'), ('NAME_INCOME_TYPE', 'Maternity leave'),
  ('NAME_EDUCATION_TYPE', 'Secondary / secondary special'), ('NAME_EDUCATION_TYPE', 'Higher education'),
  ('NAME_EDUCATION_TYPE', 'Incomplete higher'), ('NAME_EDUCATION_TYPE', 'Lower secondary'),
  ('NAME_EDUCATION_TYPE', 'Academic degree'),
  ('NAME_FAMILY_STATUS', 'Married'), ('NAME_FAMILY_STATUS', 'Single / not married'),
  ('NAME_FAMILY_STATUS', 'Civil marriage'), ('NAME_FAMILY_STATUS', 'Separated'), ('NAME_FAMILY_STATUS', 'Widow'),
  ('NAME_HOUSING_TYPE', 'House / apartment'), ('NAME_HOUSING_TYPE', 'With parents'),
  ('NAME_HOUSING_TYPE', 'Municipal apartment'), ('NAME_HOUSING_TYPE', 'Rented apartment'),
  ('NAME_HOUSING_TYPE', 'Office apartment'), ('NAME_HOUSING_TYPE', 'Co-op apartment'),
  ('OCCUPATION_TYPE', 'Laborers'), ('OCCUPATION_TYPE', 'Core staff'), ('OCCUPATION_TYPE', 'Accountants'),
  ('OCCUPATION_TYPE', 'Managers'), ('OCCUPATION_TYPE', 'Drivers'), ('OCCUPATION_TYPE', 'Sales staff'),
  ('OCCUPATION_TYPE', 'Cleaning staff'), ('OCCUPATION_TYPE', 'Cooking staff'),
  ('OCCUPATION_TYPE', 'Private service staff'), ('OCCUPATION_TYPE', 'Medicine staff'),
  ('OCCUPATION_TYPE', 'Security staff'), ('OCCUPATION_TYPE', 'High skill tech staff'),
  ('OCCUPATION_TYPE', 'Waiters/barmen staff'), ('OCCUPATION_TYPE', 'Low-skill Laborers'),
  ('OCCUPATION_TYPE', 'Realty agents'), ('OCCUPATION_TYPE', 'Secretaries'), ('OCCUPATION_TYPE', 'IT staff'),
  ('OCCUPATION_TYPE', 'HR staff'),
  ('WEEKDAY_APPR_PROCESS_START', 'MONDAY'), ('WEEKDAY_APPR_PROCESS_START', 'TUESDAY'),
  ('WEEKDAY_APPR_PROCESS_START', 'WEDNESDAY'), ('WEEKDAY_APPR_PROCESS_START', 'THURSDAY'),
  ('WEEKDAY_APPR_PROCESS_START', 'FRIDAY'), ('WEEKDAY_APPR_PROCESS_START', 'SATURDAY'),
  ('WEEKDAY_APPR_PROCESS_START', 'SUNDAY')
),
l AS (
SELECT 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS raw_value FROM applicants
  UNION ALL SELECT 'CODE_GENDER', CODE_GENDER FROM applicants
  UNION ALL SELECT 'NAME_TYPE_SUITE', NAME_TYPE_SUITE FROM applicants
  UNION ALL SELECT 'NAME_INCOME_TYPE', NAME_INCOME_TYPE FROM applicants
  UNION ALL SELECT 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE FROM applicants
  UNION ALL SELECT 'NAME_FAMILY_STATUS', NAME_FAMILY_STATUS FROM applicants
  UNION ALL SELECT 'NAME_HOUSING_TYPE', NAME_HOUSING_TYPE FROM applicants
  UNION ALL SELECT 'OCCUPATION_TYPE', OCCUPATION_TYPE FROM applicants
  UNION ALL SELECT 'WEEKDAY_APPR_PROCESS_START', WEEKDAY_APPR_PROCESS_START FROM applicants
),
c AS (SELECT column_name, raw_value, COUNT(*) AS n_rows FROM l GROUP BY 1, 2)
SELECT c.column_name, c.raw_value, c.n_rows, c.raw_value IS NULL AS is_null,
       (SELECT k.known FROM known k WHERE k.column_name = c.column_name
          AND lower(trim(k.known)) = lower(regexp_replace(c.raw_value, '^\s+|\s+$', '', 'g'))) AS near_known
FROM c
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = c.column_name AND k.known = c.raw_value)
