SELECT * FROM loan_labels
