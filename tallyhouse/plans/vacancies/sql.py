"""DuckDB reference SQL that defines the expected results of the job-market queries."""

from tallyhouse.plans.vacancies.employers import BIG_CITIES

_FLAGGED = """
flagged AS (
    SELECT *, lower(name) AS title,
           coalesce(title LIKE '%data%' OR title LIKE '%данн%', false) AS is_data,
           coalesce(
               regexp_matches(title, 'data scientist|data science|исследователь данных|machine learning')
               OR title LIKE '%машинн%обучен%' OR (contains(title, 'ml') AND NOT contains(title, 'html')),
               false
           ) AS is_data_science,
           coalesce(contains(title, 'junior') OR experience = 'Нет опыта' OR employment = 'Стажировка', false)
               AS is_junior,
           coalesce(
               NOT contains(title, 'junior')
               AND trim(experience, ' ') <> 'Нет опыта' AND trim(employment, ' ') <> 'Стажировка',
               false
           ) AS is_non_junior,
           list_avg([salary_from, salary_to]) AS salary,
           CASE WHEN trim(key_skills, ' ') <> '' THEN len(string_split(key_skills, chr(9))) ELSE 0 END::INT
               AS n_skills
    FROM vacancies
)"""

_IS_SOFTWARE = (
    "industry_id IS NOT NULL AND industry_name = 'Разработка программного обеспечения'"
)

UNCLASSIFIED_EMPLOYERS = """
SELECT DISTINCT e.id AS employer_id, e.name AS employer_name,
       CASE WHEN b.employer_id IS NULL THEN 'no_row' ELSE 'null_industry' END AS reason
FROM employers e LEFT JOIN employers_industries b ON b.employer_id = e.id WHERE b.industry_id IS NULL
"""

MARKET_REPORT = f"""
SELECT count(*) AS n_vacancies,
       (SELECT count(*) FROM employers) AS n_employers,
       (SELECT count(*) FROM areas) AS n_areas,
       (SELECT count(DISTINCT industry_id) FROM employers_industries) AS n_industries,
       count(coalesce(salary_from, salary_to)) AS with_salary,
       round(avg(salary_from))::BIGINT AS avg_salary_from,
       round(avg(salary_to))::BIGINT AS avg_salary_to,
       (SELECT count(*) FROM ({UNCLASSIFIED_EMPLOYERS})) AS without_industry,
       (SELECT count(DISTINCT employer_id) FROM employers_industries WHERE {_IS_SOFTWARE}) AS software_employers
FROM vacancies
"""

TABLE_COUNTS = """
SELECT 'vacancies' AS table_name, count(*) AS n_rows FROM vacancies
UNION ALL SELECT 'employers', count(*) FROM employers
UNION ALL SELECT 'areas', count(*) FROM areas
UNION ALL SELECT 'employers_industries', count(*) FROM employers_industries
UNION ALL SELECT 'industries', count(DISTINCT industry_id) FROM employers_industries
"""

AREA_ACTIVITY = f"""
WITH {_FLAGGED}
SELECT a.id AS area_id, a.name AS area_name, count(*) AS n_vacancies,
       count(DISTINCT v.employer_id) AS n_employers, count(*) FILTER (e.area = a.id) AS n_local,
       count(*) FILTER (is_data) AS n_data
FROM flagged v JOIN areas a ON a.id = v.area_id LEFT JOIN employers e ON e.id = v.employer_id
GROUP BY a.id, a.name
"""

ENRICHED_LISTING = f"""
WITH {_FLAGGED}
SELECT v.id, e.name AS employer_name, a.name AS area_name, salary AS salary_midpoint, n_skills,
       (SELECT count(DISTINCT industry_id) FROM employers_industries b WHERE b.employer_id = v.employer_id)
           AS num_industries,
       EXISTS (FROM employers_industries b WHERE b.employer_id = v.employer_id AND {_IS_SOFTWARE})
           AS is_it_company,
       (SELECT count(DISTINCT w.area_id) FROM vacancies w WHERE w.employer_id = v.employer_id)
           AS employer_regions
FROM flagged v LEFT JOIN employers e ON e.id = v.employer_id LEFT JOIN areas a ON a.id = v.area_id
"""

TITLE_FLAGS = f"WITH {_FLAGGED} SELECT id, is_data, is_data_science, is_junior, is_non_junior FROM flagged"

DATA_SCIENCE_REPORT = f"""
WITH {_FLAGGED}
SELECT count(*) FILTER (is_data) AS data_titles, count(*) FILTER (is_data_science) AS ds_titles,
       count(*) FILTER (is_data_science AND is_junior) AS ds_junior,
       count(*) FILTER (is_data_science AND regexp_matches(lower(key_skills), 'sql|postgres')) AS ds_sql,
       count(*) FILTER (is_data_science AND contains(lower(key_skills), 'python')) AS ds_python
FROM flagged
"""

SKILL_COUNT_STATS = f"""
WITH {_FLAGGED},
hundredths AS (
    SELECT (200 * sum(n_skills) + count(*)) // (2 * count(*)) AS everyone,
           (200 * sum(n_skills) FILTER (is_non_junior) + count_if(is_non_junior))
               // (2 * count_if(is_non_junior)) AS seniors
    FROM flagged WHERE is_data_science AND n_skills > 0
)
SELECT everyone / 100 AS all_p1, (everyone - 100) / 100 AS all_no_p1,
       seniors / 100 AS nojunior_p1, (seniors - 100) / 100 AS nojunior_no_p1
FROM hundredths
"""

SKILL_DEMAND = f"""
WITH {_FLAGGED},
listed AS (
    SELECT DISTINCT id, is_data_science, lower(trim(unnest(string_split(key_skills, chr(9))), ' ')) AS skill
    FROM flagged
)
SELECT skill, count(*) AS n_vacancies, count(*) FILTER (is_data_science) AS n_data_science,
       n_data_science / nullif((SELECT count(*) FROM flagged WHERE is_data_science), 0) AS ds_share
FROM listed WHERE skill <> '' GROUP BY skill
"""

SALARY_BY_EXPERIENCE = f"""
WITH {_FLAGGED}
SELECT trim(experience, ' ') AS experience, floor(avg(salary) + 0.5)::BIGINT AS avg_salary,
       count(*) AS n_vacancies
FROM flagged WHERE is_data_science AND is_non_junior AND salary IS NOT NULL GROUP BY 1
"""

SALARY_BY_INDUSTRY = f"""
WITH {_FLAGGED}
SELECT industry_id,
       (SELECT min(industry_name) FROM employers_industries b WHERE b.industry_id = links.industry_id)
           AS industry_name,
       count(*) AS n_vacancies, count(DISTINCT employer_id) AS n_employers, count(salary) AS n_with_salary,
       avg(salary) AS mean_salary, median(salary) AS median_salary
FROM flagged JOIN (SELECT DISTINCT employer_id, industry_id FROM employers_industries) links USING (employer_id)
WHERE industry_id IS NOT NULL GROUP BY industry_id
"""

_VACANCIES_WITH_EMPLOYER = "vacancies JOIN (SELECT id AS employer_id, name AS employer_name FROM employers) USING (employer_id)"

TOP_EMPLOYERS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, employer_name)::INT AS position, employer_name,
       count(*) AS n_vacancies
FROM {_VACANCIES_WITH_EMPLOYER} GROUP BY employer_name QUALIFY position <= 5
"""

WIDEST_AREA_REACH = f"""
SELECT employer_name, count(DISTINCT area_id) AS regions_count
FROM {_VACANCIES_WITH_EMPLOYER} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""

TOP_AREA_WITHOUT_VACANCIES = """
SELECT idle.name AS area_name, count(*) AS employer_count
FROM (FROM areas ANTI JOIN vacancies ON area_id = areas.id) idle JOIN employers ON area = idle.id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""

VACANCIES_BY_CITY = f"""
WITH cities AS (
    SELECT own.name AS region, count(*) AS vacancy_count
    FROM {_VACANCIES_WITH_EMPLOYER} JOIN areas own ON own.id = area_id JOIN areas namesake ON namesake.name = own.name
    WHERE employer_name = 'Яндекс' AND own.name IN {BIG_CITIES} GROUP BY 1
)
SELECT *, row_number() OVER (ORDER BY vacancy_count DESC, region)::INT AS position FROM cities
UNION ALL SELECT 'Total', sum(vacancy_count)::BIGINT, (count(*) + 1)::INT FROM cities
"""

THIRD_WITH_FOUR_INDUSTRIES = """
SELECT name AS employer_name FROM employers JOIN employers_industries ON employer_id = id
GROUP BY 1 HAVING count(industry_id) = 4 QUALIFY row_number() OVER (ORDER BY name) = 3
"""
