WITH verdicts AS (
    SELECT
        defect,
        defect IN broken AS by_rule,
        data_quality_flag IS NOT DISTINCT FROM defect AS by_label
    FROM (SELECT *, ${broken_rule_list} AS broken, unnest(${defect_list}) AS defect FROM claims)
)
SELECT
    defect,
    count(*) FILTER (by_rule AND by_label) AS rule_and_label,
    count(*) FILTER (by_rule AND NOT by_label) AS rule_only,
    count(*) FILTER (NOT by_rule AND by_label) AS label_only,
    count(*) FILTER (NOT by_rule AND NOT by_label) AS neither,
    rule_and_label / nullif(rule_and_label + rule_only, 0) AS rule_precision,
    rule_and_label / nullif(rule_and_label + label_only, 0) AS rule_recall
FROM unnest(${defect_list}) names(defect) LEFT JOIN verdicts USING (defect)
GROUP BY defect
