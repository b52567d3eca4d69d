-- Every deactivation row.
SELECT line_no, contrato, periodo_, deac FROM deactivations
