SELECT 1 AS pattern, duration FROM stored_phases WHERE npatterns = 1 AND patterns = [1]
