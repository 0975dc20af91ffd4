-- Person rows with a positive death count.
SELECT * FROM persons WHERE DEATH_CNT > 0
