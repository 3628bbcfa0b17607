SELECT actual, target FROM $check_row_counts WHERE check_name = 'equal_rowcount' AND NOT passed
