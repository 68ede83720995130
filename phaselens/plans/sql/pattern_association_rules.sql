SELECT array_to_string(premise.ids, ',') AS given, pattern, whole.n_phases,
       whole.n_phases / premise.n_phases AS confidence, confidence / single.support AS lift
FROM (SELECT *, unnest(ids) AS pattern FROM frequent_sets) whole
JOIN frequent_sets premise ON premise.ids = list_filter(whole.ids, lambda id: id != pattern)
JOIN frequent_sets single ON single.ids = [pattern]
WHERE 5 * whole.n_phases >= 4 * premise.n_phases
