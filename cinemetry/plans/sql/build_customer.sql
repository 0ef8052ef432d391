SELECT c.cust_id, c.last_name, c.first_name, c.email, c.street_address, c.postal_code, c.city,
       c.state_province, c.country, c.country_code, c.continent, c.yrs_customer,
       c.promotion_response, c.loc_lat, c.loc_long, e.age, e.commute_distance, e.credit_balance,
       e.education, e.full_time, e.gender, e.household_size, e.income, e.income_level,
       e.insuff_funds_incidents, e.job_type, e.late_mort_rent_pmts, e.marital_status,
       e.mortgage_amt, e.num_cars, e.num_mortgages, e.pet, e.rent_own, e.segment_id,
       e.work_experience, e.yrs_current_employer, e.yrs_residence
FROM customer_contact c JOIN customer_extension e ON c.cust_id = e.cust_id
