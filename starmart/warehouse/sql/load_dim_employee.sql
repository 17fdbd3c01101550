SELECT employee_id, employee_key, first_name, last_name, job_title, reports_to, hire_date
FROM employees
