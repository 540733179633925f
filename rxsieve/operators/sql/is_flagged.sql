(data_quality_flag IS DISTINCT FROM 'CLEAN')
